"""The catalog of industries, assets, equipment and sensor tags."""
