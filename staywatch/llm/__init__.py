"""Text corpus preparation for language model training.

The rest of the library does not depend on this package. Its operators share two conventions: null
text is treated as empty, and an output column overwrites an input column of the same name.
"""
