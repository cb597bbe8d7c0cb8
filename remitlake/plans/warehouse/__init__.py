"""Jobs that build and maintain the star schema and its supporting data lake zones."""
