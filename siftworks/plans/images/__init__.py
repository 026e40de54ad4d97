"""Image jobs: detection filtering, context classification and parsing of manual annotations."""
