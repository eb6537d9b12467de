"""The company registry: its initial dump, subsequent deliveries and resulting version history."""
