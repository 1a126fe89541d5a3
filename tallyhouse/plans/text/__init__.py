"""Jobs that count, measure and route the words and lines of text files."""
