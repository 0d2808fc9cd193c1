"""Building, publishing, maintaining and querying the star schema."""
