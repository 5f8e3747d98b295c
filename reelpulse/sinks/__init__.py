"""Writers: tab-separated reports, scored-post CSV and upsert tables."""
