"""Layer builders and reports; each is DataFrame in, DataFrame out."""
