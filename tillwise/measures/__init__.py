"""Report measures that support arbitrary grouping and filtering across the star schema."""
