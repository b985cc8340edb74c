"""The warehouse model: transformations from raw feeds to tables, and the view used by reports."""
