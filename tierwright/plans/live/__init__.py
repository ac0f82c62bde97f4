"""Jobs for the live KPIs."""
