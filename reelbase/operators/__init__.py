"""Generic ``DataFrame -> DataFrame`` operators over catalog tables."""
