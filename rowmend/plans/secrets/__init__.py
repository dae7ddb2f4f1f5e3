"""Jobs for the secret store and for encrypted columns."""
