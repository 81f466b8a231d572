"""Jobs that write tables: loads, view builds, quarantine, merges and the run-all batch."""
