"""Reading and writing container files, text files, topics and the schema registry."""
