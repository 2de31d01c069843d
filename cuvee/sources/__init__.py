"""Reading the sample tables and raw lab exports, and writing result folders."""
