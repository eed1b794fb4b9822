"""Provider, claim, temporal, network and interaction features."""
