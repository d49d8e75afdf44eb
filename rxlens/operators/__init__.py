"""Generic, skew-aware building blocks: interval operators, constraint passes, profiles."""
