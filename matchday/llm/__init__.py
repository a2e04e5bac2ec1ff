"""Operators that prepare text, vectors, pages and chats for language-model training."""
