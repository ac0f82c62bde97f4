"""Jobs for campaign closes and the review KPIs."""
