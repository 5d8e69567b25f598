"""Reading and writing tables, and parsing raw landed CSV lines."""
