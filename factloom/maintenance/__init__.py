"""Maintenance of a stored model: diffing, merging and remapping ids in new deliveries."""
