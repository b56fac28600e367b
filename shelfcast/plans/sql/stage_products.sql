SELECT * EXCLUDE (unnamed_0) FROM cleaned_listings
