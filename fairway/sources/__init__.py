"""Reading raw tables and feeds, and writing result tables."""
