"""The additive rating model: parameters, fitting and inference."""
