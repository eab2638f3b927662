"""Reading input tables and landed export files, and loading dimension files."""
