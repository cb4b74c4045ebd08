"""Preparing text for language-model training: tokenizing, filtering, deduplicating, archiving."""
