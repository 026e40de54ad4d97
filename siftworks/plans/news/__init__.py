"""News feed jobs: article pagination and image extraction from fetched pages."""
