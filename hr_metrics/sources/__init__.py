"""Reading the marts with declared schemas, CSV export, and replaying a stored log as a stream."""
