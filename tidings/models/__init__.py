"""Models trained on earlier years and evaluated on later ones, each against a simple baseline."""
