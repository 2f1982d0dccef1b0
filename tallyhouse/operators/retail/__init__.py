"""Transform raw retail exports into a star schema and a wide model, and query both."""
