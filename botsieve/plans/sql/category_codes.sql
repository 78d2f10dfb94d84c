-- Each category's place in sorted order; null is -1.
SELECT id,
       if(account_type IS NULL, -1,
          dense_rank() OVER (ORDER BY account_type) - 1)::INTEGER AS account_type,
       if(geo_enabled IS NULL, -1,
          dense_rank() OVER (ORDER BY geo_enabled) - 1)::INTEGER AS geo_enabled,
       if(verified IS NULL, -1,
          dense_rank() OVER (ORDER BY verified) - 1)::INTEGER AS verified,
       if(has_extended_profile IS NULL, -1,
          dense_rank() OVER (ORDER BY has_extended_profile) - 1)::INTEGER AS has_extended_profile,
       if(default_profile IS NULL, -1,
          dense_rank() OVER (ORDER BY default_profile) - 1)::INTEGER AS default_profile,
       if(default_profile_image IS NULL, -1,
          dense_rank() OVER (ORDER BY default_profile_image) - 1)::INTEGER AS default_profile_image
FROM ${labelled_first_lines}
