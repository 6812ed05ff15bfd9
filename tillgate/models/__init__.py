"""Models trained on stored transaction history."""
