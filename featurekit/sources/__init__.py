"""Readers and writers: declared table schemas, text files, binary image files, stored tables."""
