"""Advertising market analysis for a programming course, based on a survey of new coders."""
