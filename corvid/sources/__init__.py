"""Readers and writers: catalog tables, batch files, archives, image folders, CSV."""
