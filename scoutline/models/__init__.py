"""Average-hitter and league models, including training and persistence."""
