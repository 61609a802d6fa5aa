"""The win classifier: an MLlib pipeline of encoders and a random forest."""
