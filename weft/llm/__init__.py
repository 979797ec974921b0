"""Operators that prepare text for language-model training: cleaning, scoring, filtering, encoding."""
