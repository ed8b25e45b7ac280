"""Models trained on historical outcomes to predict gap dismissals, claim denials and passes."""
