"""Jobs: each reads the grid tables from a folder and runs one operator chain."""
