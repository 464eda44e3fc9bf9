"""Jobs: each reads a raw dataset folder and returns (or stores) one report."""
