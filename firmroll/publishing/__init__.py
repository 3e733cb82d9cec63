"""Blue/green publishing of company snapshots together with their contact cache."""
