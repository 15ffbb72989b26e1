"""Jobs: read the tables under a root folder, run operators, write snapshots where a job stores results."""
