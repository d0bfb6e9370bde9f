"""End-to-end jobs that load readings from files, chunks or staging into the warehouse."""
