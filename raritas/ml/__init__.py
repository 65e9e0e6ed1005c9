"""MLlib training, model search, persistence and scoring of the rarity model."""
