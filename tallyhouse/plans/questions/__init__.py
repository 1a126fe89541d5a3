"""Search and ranking of questions from a Q&A site."""
