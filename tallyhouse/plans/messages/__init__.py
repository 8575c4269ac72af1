"""Text messages and documents: word frequencies, word clouds and plain-text export."""
