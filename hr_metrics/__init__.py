"""Workforce metrics on Spark: headcount, attrition and recruiting reports, saved-view
evaluation, a keyed result store with expiry, conformed loads, data-quality reports, masking,
CSV export and streaming jobs. Operators take and return DataFrames; jobs in `plans` read the
marts from a folder and return their report.
"""

__version__ = "0.1.0"
