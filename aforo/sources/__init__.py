"""Reading landed tables, landing raw text and the layered storage layout."""
