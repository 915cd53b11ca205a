"""Preparation of language-model training text: cleaning, de-duplication, mixing and export."""
