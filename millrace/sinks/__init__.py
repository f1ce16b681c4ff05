"""Writers: delimited and compressed text, routed outputs, key/value files and tables."""
