"""Data sources: the drop folder, its text files and workbooks, and the source system."""
