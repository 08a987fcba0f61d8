"""Build, store, maintain and join the tables of the normalised layer and the star schema."""
