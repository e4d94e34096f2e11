SELECT range::INTEGER AS report_year FROM range(2019, 2024)
