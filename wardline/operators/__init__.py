"""Generic DataFrame operators; they take the domain declarations as arguments."""
