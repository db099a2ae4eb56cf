"""Transform bronze JSON records into flat, typed and deduplicated silver tables."""
