"""Reading the corpus, topic and store tables, and selecting source files."""
