"""Jobs for web-shop orders."""
