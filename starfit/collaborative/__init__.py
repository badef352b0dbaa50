"""Collaborative filtering models, trained on the user-item residuals left after removing item and user effects."""
