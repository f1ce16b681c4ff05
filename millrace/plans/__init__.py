"""Named queries over a folder of landed tables, and the file-to-file jobs built on them."""
