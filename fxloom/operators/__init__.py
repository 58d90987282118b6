"""DataFrame operators over keyed price-bar series."""
