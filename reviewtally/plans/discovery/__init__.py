"""Jobs that discover products, brands and aliases missing from the dictionary."""
