"""Raw source readers, derived table storage and staging of intermediate results."""
