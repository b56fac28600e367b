SELECT * EXCLUDE (unnamed_0) FROM listing_features
