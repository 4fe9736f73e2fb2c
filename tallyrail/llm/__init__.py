"""Operators that turn a web crawl into training data for language models.

See README.md in this directory for the full list. This package depends on the rest of the
library, which never imports it.
"""
