"""Reports on uploads in the landing area, before ingestion."""
