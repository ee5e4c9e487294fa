"""Files and tables on shared storage that survive executor loss."""
